"""Do-not-contact lists and compliance audits."""
