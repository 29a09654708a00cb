"""Jobs over a lake root: each resolves its data-dependent defaults, runs operators
and, where it maintains a table, writes it to a fresh folder of its run."""
