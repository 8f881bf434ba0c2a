"""Job tests on small synthetic inputs with hand-computed results, focused on ties, nulls and boundary values."""
