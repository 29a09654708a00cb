"""Lake readers with explicit schemas, and table writers: rebuilds, upserts,
incremental loads, history replay and partition mirroring."""
