"""Access governance: reports on exported grants, and table copies with personal data removed."""
