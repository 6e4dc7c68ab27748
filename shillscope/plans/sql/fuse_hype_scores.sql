{product_scores}
