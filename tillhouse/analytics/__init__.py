"""Customer, product, price, market basket and revenue trend analytics for a cleaned snapshot."""
