"""DataFrame transformations. None of them reads or writes a deployment's storage locations."""
