"""Load planning and read partitioning: specs, manifests, key ranges and sizing."""
