"""Writers for reports, published tables and state tables persisted between runs."""
