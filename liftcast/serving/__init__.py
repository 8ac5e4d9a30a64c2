"""Features, forecasts and prescriptions for upcoming sessions."""
