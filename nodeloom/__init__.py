"""nodeloom: node embeddings for large weighted graphs, built on Spark DataFrames.

The dataflow is

    edge text / edge log -> validated edges -> undirected weighted graph
        -> capped adjacency -> transition probabilities -> reproducible random walks
        -> skip-gram vectors (Spark MLlib) -> exact or approximate cosine top-k index

Every step is a function from DataFrame to DataFrame so that Catalyst can plan,
prune and push down across steps. The packages are:

* ``nodeloom.sources``    readers and validators for edge text, the edge log,
                          saved vectors and order lines
* ``nodeloom.operators``  graph, walk, embedding, similarity and label operators
* ``nodeloom.functions``  reusable column expressions
* ``nodeloom.plans``      end-to-end jobs that read tables and write results
* ``nodeloom.streaming``  incremental (Structured Streaming) versions of the loaders
"""

__version__ = "0.1.0"
