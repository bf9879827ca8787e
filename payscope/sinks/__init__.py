"""Writers for ordered text outputs."""
