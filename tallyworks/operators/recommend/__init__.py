"""Association rules, similarity search and recommenders over baskets."""
