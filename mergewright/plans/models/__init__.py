"""Train MLlib models on profiles and deals, and publish them together with their scores."""
