"""Sales trend, customer, market, basket and approximate analytics built on the models."""
