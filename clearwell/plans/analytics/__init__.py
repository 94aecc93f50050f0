"""Water quality metrics over time and by location, actor and network."""
