"""DataFrame transformations, parameterised by column name so they work on any weighted, coded dataset."""
