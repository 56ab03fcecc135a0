"""Readers and writers: the transaction topic, feature views and archives."""
