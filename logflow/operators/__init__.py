"""DataFrame operators: messages, images, weather readings, sketches and ordering."""
