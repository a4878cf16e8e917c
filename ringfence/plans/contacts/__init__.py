"""Identity resolution across lead sheets, applications, contact history and orders."""
