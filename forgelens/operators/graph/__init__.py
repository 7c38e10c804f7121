"""Follow and contribution graphs, and the network metrics computed on them."""
