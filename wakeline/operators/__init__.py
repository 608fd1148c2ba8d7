"""DataFrame operators that turn raw records into ranked collisions, and the skew-resistant primitives they use."""
