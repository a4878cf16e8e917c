"""Enrollment campaigns targeting applicants to partner institutions."""
