"""Table builders: the fact table, the dimensions and the star-schema job."""
