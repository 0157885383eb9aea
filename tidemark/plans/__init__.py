"""Jobs over an estate folder, one per report or pipeline step: each takes (spark, estate folder) and returns a
DataFrame; jobs that encrypt also take a KeyRing."""
