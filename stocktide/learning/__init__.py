"""Machine learning models for order, purchase and catalogue data. Training and inference both run on Spark."""
