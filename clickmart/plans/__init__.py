"""End-to-end jobs that chain the operators over the shop's tables."""
