"""A SentencePiece vocabulary with streaming Viterbi segmentation.

For a unigram model, the best path has the highest sum of piece scores. A BPE model has no such
scores, but a sequence of pieces is its BPE encoding if and only if every adjacent pair is unchanged
when re-encoded on its own (Berglund and van der Merwe, 2023). Allowing only those transitions
leaves a single path, so the ids match the sentencepiece library for both model types.
"""

from collections.abc import Iterable, Iterator

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 19

# Protobuf field numbers and enum values used in the model file.
PIECES_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
UNIGRAM_MODEL, BPE_MODEL = 1, 2
SPECIAL_PIECE_TYPES = (4, 5)

# A path is the list [score, last piece, backpointer to the previous path, end character offset].
SCORE, PIECE, BEFORE, END = range(4)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte & 0x7F | read_varint(next(stream)) << 7

    for first_byte in stream:
        field_number, wire_type = divmod(read_varint(first_byte), 8)
        size = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
        yield field_number, (
            size if wire_type == 0 else bytes(next(stream) for _ in range(size))
        )


def _is_bpe_model(content: bytes) -> bool:
    """Return True for BPE and False for unigram. Raise ``ValueError`` for unsupported models."""
    model_type = UNIGRAM_MODEL
    for field_number, value in _iter_protobuf_fields(content):
        if field_number == TRAINER_FIELD:
            model_type = dict(_iter_protobuf_fields(value)).get(TYPE_FIELD, model_type)
        elif (
            field_number == PIECES_FIELD
            and dict(_iter_protobuf_fields(value)).get(TYPE_FIELD)
            in SPECIAL_PIECE_TYPES
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
    if model_type not in (UNIGRAM_MODEL, BPE_MODEL):
        raise ValueError("only unigram and BPE models are supported")
    return model_type == BPE_MODEL


def _longest_common_prefix(paths: list[list]) -> list:
    """Return the longest path that is a prefix of all ``paths``."""
    common = paths[0]
    for path in paths[1:]:
        while path is not common:
            if path[END] > common[END]:
                path = path[BEFORE]
            else:
                common = common[BEFORE]
    return common


def _commit(path: list) -> list[str]:
    """Return a path's uncommitted pieces and clear its backpointer to release them."""
    pieces, node = [], path
    while node[BEFORE] is not None:
        pieces.append(node[PIECE])
        node = node[BEFORE]
    path[BEFORE] = None
    return pieces[::-1]


class SentencePieceModel:
    """The vocabulary of a SentencePiece model file, with ``SPACE_MARK`` replaced by a space."""

    def __init__(self, content: bytes):
        model = self._processor = SentencePieceProcessor(model_proto=content)
        self.unknown_id = model.unk_id()
        self.adds_space = self.normalize("a") == " a"
        self.ids: dict[str, int] = {}
        self.spellings: list[bytes] = []
        self._byte_ids: dict[int, int] = {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                self.spellings.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                self.spellings.append(model.decode([piece_id]).encode())
            else:
                self.ids[piece] = piece_id
                self.spellings.append(piece.encode())
        self.window = max(map(len, self.ids))
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._unfinished = {
            piece[:end] for piece in self.ids for end in range(1, len(piece))
        }
        self._is_bpe = _is_bpe_model(content)
        self._stable: dict[tuple[str, str], bool] = {}

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` reproduces the same two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        no_merge = float("-inf")
        merge_scores = [
            get_score(symbols[i] + symbols[i + 1], no_merge)
            for i in range(len(symbols) - 1)
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], no_merge)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
        if len(self._stable) >= PAIR_CACHE_SIZE:
            self._stable.clear()
        is_stable = self._stable[left, right] = symbols == (
            [left, right] if left else [right]
        )
        return is_stable

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of normalized text as soon as no later character can change it.

        Only paths that a piece could still extend stay active, so all end within the last
        ``window`` characters. Their common prefix is committed every ``window`` characters.
        """
        scores, prefixes = self._scores, self._unfinished
        is_bpe, pair_cache = self._is_bpe, self._stable
        best_path = [0.0, "", None, 0]
        active = [("", best_path)]
        for end, character in enumerate(characters, 1):
            best_path, next_active = None, []
            for prefix, path in active:
                piece = prefix + character
                if piece in prefixes:
                    next_active.append((piece, path))
                if prefix and piece not in scores:
                    continue
                if not is_bpe:
                    score = path[SCORE] + scores.get(piece, self._unknown_score)
                    if best_path is None or score > best_path[SCORE]:
                        best_path = [score, piece, path, end]
                elif best_path is None:
                    is_stable = pair_cache.get((path[PIECE], piece))
                    if (
                        is_stable
                        or is_stable is None
                        and self._stay_apart(path[PIECE], piece)
                    ):
                        best_path = [0.0, piece, path, end]
            next_active.append(("", best_path))
            active = next_active
            if end % self.window == 0:
                yield from _commit(_longest_common_prefix([path for _, path in active]))
        yield from _commit(best_path)

    def encode(self, characters: Iterable[str]) -> list[int]:
        """Encode normalized text as ids. Unknown characters use byte fallback if available."""
        ids = []
        for piece in self.segment(characters):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids
