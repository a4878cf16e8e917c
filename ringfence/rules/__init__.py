"""Declarative business rules for the call centre. Rules can change without modifying any job."""
