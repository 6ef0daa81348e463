"""A product quantizer (Jégou, Douze and Schmid, 2011) that encodes each subvector as one byte."""

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 512


@dataclass(frozen=True)
class Codec:
    """A product quantization codec. ``codebooks[subspace, code]`` holds that code's centroid."""

    codebooks: np.ndarray

    @property
    def parts(self) -> int:
        """The number of subvectors, which is also the code length in bytes."""
        return self.codebooks.shape[0]

    @property
    def dim(self) -> int:
        """The vector dimension."""
        return self.parts * self.codebooks.shape[2]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each subvector as the index of its nearest centroid."""
        # The nearest centroid c maximises x.c - |c|²/2: a single dot product if 1 is appended to x.
        half_sq_norms = (self.codebooks**2).sum(axis=2, keepdims=True) / 2
        augmented_codebooks = (
            np.concatenate([self.codebooks, -half_sq_norms], axis=2)
            .transpose(0, 2, 1)
            .copy()
        )
        codes = np.empty((len(vectors), self.parts), np.uint8)
        for start in range(0, len(vectors), _BATCH_ROWS):
            batch = vectors[start : start + _BATCH_ROWS]
            subvectors = np.ones(
                (self.parts, len(batch), augmented_codebooks.shape[1]), np.float32
            )
            subvectors[:, :, :-1] = batch.reshape(len(batch), self.parts, -1).swapaxes(
                0, 1
            )
            for subspace, codebook in enumerate(augmented_codebooks):
                codes[start : start + _BATCH_ROWS, subspace] = (
                    subvectors[subspace] @ codebook
                ).argmax(axis=1)
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        n_subspaces, n_centroids, subvector_dim = self.codebooks.shape
        subvectors = self.codebooks.reshape(-1, subvector_dim).take(
            codes + n_centroids * np.arange(n_subspaces), axis=0
        )
        return subvectors.reshape(len(codes), self.dim)
