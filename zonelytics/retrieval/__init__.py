"""Document stores, similarity search and the batch assistant built on them."""
