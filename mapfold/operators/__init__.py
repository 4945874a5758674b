"""Data operators: address-pair counts, means, graph triangles, greedy coloring, meshes."""
