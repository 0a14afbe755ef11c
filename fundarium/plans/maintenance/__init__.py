"""Jobs that keep stored tables consistent: constraints, ids, cascades and merges."""
