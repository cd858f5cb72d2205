"""Models trained on listings: prices, brands, price tiers, trends and market segments."""
