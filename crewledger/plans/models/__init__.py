"""The silver and gold models and the builds that refresh them."""
