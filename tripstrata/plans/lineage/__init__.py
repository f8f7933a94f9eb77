"""Analysis of the lineage graph, whose edges are jobs that read one asset and write another."""
