"""DataFrame operators: decode, filter, translate, score, aggregate, link and learn."""
