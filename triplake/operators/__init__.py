"""DataFrame -> DataFrame operators: gate, rules, state, metrics, quality."""
