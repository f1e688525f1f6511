"""DataFrame operators: screening rules, scores, text, similarity search, ranking and checks."""
