"""Water quality jobs by pipeline stage. Each stage's ``queries`` module binds them to tables."""
