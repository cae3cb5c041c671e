"""The batch load: cleanse each feed, join clicks to items, gate and promote."""
