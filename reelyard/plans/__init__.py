"""Film pipelines: domain logic expressed as DataFrame plans built on the generic operators."""
