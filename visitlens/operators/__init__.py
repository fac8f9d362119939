"""DataFrame operators: labels, feature tables, unnesting, exact ranking, metrics, encoders, boosting."""
