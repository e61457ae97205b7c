"""Column expressions shared by every stage: zones, instants, money and scores."""
