"""A dictionary of bounded size for values that are costly to work out again."""

from __future__ import annotations


class Recent(dict):
    """Keeps between ``size`` and twice as many entries, those used last.

    Full, it moves all entries aside; one that is then asked for comes back, and
    the others go when it is full again.
    """

    def __init__(self, size: int):
        super().__init__()
        self.size, self.aside = size, {}

    def __missing__(self, key):
        value = self.aside[key]
        self[key] = value
        return value

    def unknown(self, keys) -> list:
        """Those of ``keys`` that are not kept; the others are back among the current ones."""
        aside = self.aside
        lacking = []
        for key in keys:
            if key not in self:
                if key in aside:
                    self[key] = aside[key]
                else:
                    lacking.append(key)
        return lacking

    def make_room(self) -> None:
        """Call between uses: what was just looked up may be moved aside but stays known."""
        if len(self) > self.size:
            self.aside = dict(self)
            self.clear()
