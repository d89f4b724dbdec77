"""Lead analytics: targets, funnel stages, campaigns, contacts and attribution."""
