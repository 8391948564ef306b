"""General-purpose DataFrame operators, designed to stay parallel under heavy key skew."""
