"""Pure DataFrame -> DataFrame building blocks of the traffic pipeline."""
