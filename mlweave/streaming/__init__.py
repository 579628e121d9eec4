"""Online learning on streams: linear and logistic regression by gradient
steps per batch, and streaming k-means, with the model kept as a small
versioned state table so a restarted stream resumes exactly."""
