"""Small helpers shared by the operators: money, calendar arithmetic, spend tiers and joins."""
