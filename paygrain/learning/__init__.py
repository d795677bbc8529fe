"""Machine learning for pay models and role taxonomies."""
