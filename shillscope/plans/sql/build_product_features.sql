{product_features}
