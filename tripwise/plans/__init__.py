"""End-to-end plans: model workflows, CSV export and request scoring."""
