"""Statistical models of products, customers and revenue."""
