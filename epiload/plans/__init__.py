"""Feed specifications, feed loads and the analytical queries over the warehouse."""
