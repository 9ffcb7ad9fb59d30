"""DataFrame-to-DataFrame operators over bars, trades and vendor payloads."""
