"""DataFrame operators: cleaning, features, encoding, splitting, training,
evaluation, validation, scoring and profiling."""
