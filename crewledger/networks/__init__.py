"""Graph analyses of links between people at any depth: approver hierarchies and identity resolution."""
