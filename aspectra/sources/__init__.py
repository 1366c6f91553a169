"""Readers and writers: labelled feedback, prediction logs, uploaded files."""
