"""Shared drive inputs: files currently loaded in the dialer and lead workbooks."""
