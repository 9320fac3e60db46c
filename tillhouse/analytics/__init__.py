"""Campaign, customer, catalogue and order history analytics built on the warehouse models."""
