"""Pipelines that turn raw lead sheets into dialer files, excluding suppressed contacts."""
