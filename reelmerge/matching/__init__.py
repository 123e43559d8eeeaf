"""Entity resolution for films that exact key matching misses: spelling variants, year mismatches and former titles."""
