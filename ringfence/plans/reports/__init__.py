"""Dialer performance reports."""
