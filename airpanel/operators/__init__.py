"""DataFrame-to-DataFrame operators over the readings table and its derivatives."""
