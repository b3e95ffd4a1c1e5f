"""Score sales leads by the quality of their contact data."""
