"""Convert staffing requests to events and apply master-data requests to the dimensions."""
