"""Phrases and notices by which the license scan recognises a license, in lower case."""

#: A phrase found word for word names its license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Paragraphs of common license notices; a long enough part of one names its license.
NOTICES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and"
        " associated documentation files the software to deal in the software without restriction",
        "the above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the software",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability"
        " whether in an action of contract tort or otherwise arising from out of or in connection with the software",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the"
        " following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
        " following disclaimer in the documentation and or other materials provided with the distribution",
        "this software is provided by the copyright holders and contributors as is and any express or implied"
        " warranties including but not limited to the implied warranties of merchantability and fitness for a"
        " particular purpose are disclaimed",
    ],
    "apache": [
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "unless required by applicable law or agreed to in writing software distributed under the license"
        " is distributed on an as is basis without warranties or conditions of any kind",
    ],
    "gpl": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu"
        " general public license as published by the free software foundation",
        "this program is distributed in the hope that it will be useful but without any warranty without even the"
        " implied warranty of merchantability or fitness for a particular purpose",
        "you should have received a copy of the gnu general public license along with this program",
    ],
    "mpl": [
        "this source code form is subject to the terms of the mozilla public license",
        "if a copy of the mpl was not distributed with this file you can obtain one at",
    ],
    "cc-by": ["this work is licensed under a creative commons attribution international license"],
    "cc-by-nc": ["licensed under cc by nc"],
    "cc0": ["to the extent possible under law the author has waived all copyright and related or neighboring rights"],
    "proprietary": ["all rights reserved"],
}

#: Two words that must be among those found of a notice, where the rest also stands in another license.
DECIDING = {"licensed under cc by nc": "by nc"}
