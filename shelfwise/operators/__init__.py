"""DataFrame operators of the pricing engine, one subpackage per stage."""
